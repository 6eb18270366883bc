-- Each ward's occupied beds against the roster's latest usable figure for the day.
-- uses: ward_occupancy, bed_figures
SELECT o.ward, date, occupied_beds, staffed_beds, occupied_beds / nullif(staffed_beds, 0) AS occupancy_rate,
    occupied_beds > staffed_beds AS over_capacity,
    count(*) FILTER (occupied_beds > staffed_beds) OVER (PARTITION BY o.ward ORDER BY date) AS days_over_capacity
FROM ward_occupancy o ASOF LEFT JOIN bed_figures f ON o.ward = f.ward AND date >= valid_from
