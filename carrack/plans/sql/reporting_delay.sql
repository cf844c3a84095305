-- Lines of each reporter and month by the months they took to arrive, and the share known by then.
@@clean_trade_lines@@,
arrived AS (
  SELECT DISTINCT line_id, loaded_at AT TIME ZONE 'UTC' AS loaded FROM trade_rows
),
delays AS (
  SELECT reporter, month_id,
         CAST(year(loaded) * 12 + month(loaded) - (month_id // 100 * 12 + month_id % 100) AS INTEGER) AS delay,
         count(*) AS n_lines, coalesce(sum(trade_value), 0.0) AS trade_value
  FROM clean JOIN arrived USING (line_id) GROUP BY ALL
)
SELECT *, sum(n_lines) OVER (PARTITION BY reporter, month_id ORDER BY delay)
          / sum(n_lines) OVER (PARTITION BY reporter, month_id) AS known_share
FROM delays
