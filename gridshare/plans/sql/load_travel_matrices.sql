SELECT 'car' AS scenario, from_id, to_id, travel_time FROM matrix_car
UNION ALL SELECT 'transit', from_id, to_id, travel_time FROM matrix_transit
UNION ALL SELECT 'upgrade', from_id, to_id, travel_time FROM matrix_upgrade
