-- The stream ends at the daily grain of the no-show indicator.
-- uses: kpi_no_show_rate
SELECT strptime(period, '%Y%m%d')::DATE AS date, * EXCLUDE (grain, period) FROM kpi_no_show_rate WHERE grain = 'day'
