SELECT cal_year, count(*) AS total_rows FROM $sales_view GROUP BY ALL
