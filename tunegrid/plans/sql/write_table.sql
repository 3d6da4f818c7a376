-- write_table: fetch_runs read back after two overwrites
SELECT run_id, min(status) AS status, CAST(1 AS BIGINT) AS copies FROM fetch_runs GROUP BY run_id
