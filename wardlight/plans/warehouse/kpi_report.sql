-- The sizes of the five indicators and the scorecard.
-- uses: kpi_bed_occupancy, kpi_average_los, kpi_admission_volume, kpi_discharge_volume, kpi_no_show_rate
-- uses: monthly_kpi_scorecard
SELECT 'kpi_bed_occupancy' AS table_name, count(*) AS row_count FROM kpi_bed_occupancy
UNION ALL SELECT 'kpi_average_los', count(*) FROM kpi_average_los
UNION ALL SELECT 'kpi_admission_volume', count(*) FROM kpi_admission_volume
UNION ALL SELECT 'kpi_discharge_volume', count(*) FROM kpi_discharge_volume
UNION ALL SELECT 'kpi_no_show_rate', count(*) FROM kpi_no_show_rate
UNION ALL SELECT 'monthly_kpi_scorecard', count(*) FROM monthly_kpi_scorecard
