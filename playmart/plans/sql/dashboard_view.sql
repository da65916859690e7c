-- uses: dashboard_rows
SELECT * EXCLUDE (download) FROM dashboard_rows WHERE download = 'landed'
