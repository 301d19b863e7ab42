-- Each courier's most used vehicle type.
SELECT courier_id, vehicle_type_id, services, vehicle_name FROM courier_vehicle
