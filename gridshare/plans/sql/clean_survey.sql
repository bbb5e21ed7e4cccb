SELECT state || county || tract || block_group AS geoid,
    try_cast(b01003_001e AS INTEGER) AS pop_total,
    try_cast(b25044_001e AS INTEGER) AS households_total,
    b19013_001e AS median_income,
    b19313_001e AS income_total,
    try_cast(b25044_003e + b25044_010e AS INTEGER) AS hh_no_car_total,
    try_cast(b15003_001e AS INTEGER) AS pop_25_plus_total,
    try_cast(b15003_022e + b15003_023e + b15003_024e + b15003_025e AS INTEGER) AS bachelors_plus_total,
    try_cast(b08301_001e AS INTEGER) AS workers_16_plus_total,
    try_cast(b08301_003e AS INTEGER) AS drove_alone_total,
    try_cast(b08301_004e AS INTEGER) AS carpooled_total,
    try_cast(b08301_010e AS INTEGER) AS took_transit_total,
    try_cast(b08301_021e AS INTEGER) AS worked_from_home_total
FROM survey_groups
