SELECT * FROM resent_rows QUALIFY resent_at = max(resent_at) OVER (PARTITION BY file_date)
