-- Each customer's recorded version at 2026-07-15 00:00 UTC (DuckDB).
select * from snapshot_customers
where valid_from <= TIMESTAMPTZ '2026-07-15 00:00:00+00'
  and (valid_to is null or valid_to > TIMESTAMPTZ '2026-07-15 00:00:00+00')
