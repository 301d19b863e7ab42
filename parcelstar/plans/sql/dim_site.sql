-- The dim_site table.
SELECT * FROM dim_site
