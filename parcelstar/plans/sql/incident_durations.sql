-- Open hours of incidents until they were resolved, from the periods between their steps.
WITH opened AS (
    SELECT i.incident_id, i.incident_type_id, coalesce(i.reported_at, min(u.updated_at)) AS opened_at
    FROM incidents i LEFT JOIN incident_updates u ON u.incident_id = i.incident_id GROUP BY i.incident_id, i.incident_type_id, i.reported_at),
marks AS (
    SELECT o.incident_id, o.opened_at, u.update_id, u.updated_at, u.courier_id, lower(trim(u.status)) = 'resuelta' AS closes
    FROM opened o JOIN incident_updates u ON u.incident_id = o.incident_id AND u.updated_at >= o.opened_at
    WHERE lower(trim(u.status)) IN ('resuelta', 'reabierta')),
placed AS (
    SELECT *, lag(closes, 1, false) OVER w AS was_closed, lag(updated_at, 1, opened_at) OVER w AS since
    FROM marks WINDOW w AS (PARTITION BY incident_id ORDER BY updated_at, update_id)),
course AS (
    SELECT incident_id, sum(CASE WHEN NOT was_closed THEN epoch_us(updated_at) - epoch_us(since) ELSE 0 END) / 3.6e9 AS hours,
           count(*) FILTER (WHERE was_closed AND NOT closes) AS reopenings, arg_max(closes, (updated_at, update_id)) AS closed
    FROM placed GROUP BY incident_id),
ends AS (
    SELECT DISTINCT ON (incident_id) incident_id, updated_at, courier_id FROM placed WHERE closes AND NOT was_closed
    ORDER BY incident_id, updated_at DESC, update_id DESC)
SELECT o.incident_id, o.incident_type_id, o.opened_at, CASE WHEN c.closed THEN e.updated_at END AS resolved_at,
       CASE WHEN c.closed THEN e.courier_id END AS courier_id, CASE WHEN c.closed THEN c.hours END AS open_hours,
       coalesce(c.reopenings, 0) AS reopenings
FROM opened o LEFT JOIN course c USING (incident_id) LEFT JOIN ends e USING (incident_id)
