"""DuckDB building blocks for the statements that state what the jobs return.

``PARSED_RECORDS_CTE`` defines ``parsed``: every row of ``quote_messages``
with its symbol, bar time, five numbers and validity, parsed as the jobs do.
"""

PARSED_RECORDS_CTE = """
decoded AS (
    SELECT topic, "partition", "offset", "timestamp",
           try(decode("key")) AS k,
           try(decode("value")) AS v
    FROM quote_messages
),
fields AS (
    SELECT topic, "partition", "offset", "timestamp", k,
           CASE WHEN json_valid(v) THEN upper(trim(json_extract_string(v, '$.symbol'))) END AS symbol,
           CASE WHEN json_valid(v) THEN TRY_CAST(trim(json_extract_string(v, '$."1. open"')) AS DOUBLE) END AS "open",
           CASE WHEN json_valid(v) THEN TRY_CAST(trim(json_extract_string(v, '$."2. high"')) AS DOUBLE) END AS high,
           CASE WHEN json_valid(v) THEN TRY_CAST(trim(json_extract_string(v, '$."3. low"')) AS DOUBLE) END AS low,
           CASE WHEN json_valid(v) THEN TRY_CAST(trim(json_extract_string(v, '$."4. close"')) AS DOUBLE) END AS "close",
           CASE WHEN json_valid(v) THEN TRY_CAST(trim(json_extract_string(v, '$."5. volume"')) AS DOUBLE) END AS volume
    FROM decoded
),
parsed AS (
    SELECT f.topic, f."partition", f."offset", f."timestamp", f.symbol,
           COALESCE(
               timezone(COALESCE(t.source_tz, 'UTC'),
                        COALESCE(try_strptime(f.k, '%Y-%m-%d %H:%M:%S'), try_strptime(f.k, '%Y-%m-%d %H:%M'))),
               try_strptime(f.k, '%Y-%m-%dT%H:%M:%S%z')
           ) AS bar_ts,
           f."open", f.high, f.low, f."close", f.volume
    FROM fields f LEFT JOIN tickers t ON t.symbol = f.symbol
),
checked AS (
    SELECT *,
           COALESCE(symbol IS NOT NULL AND bar_ts IS NOT NULL AND isfinite("open") AND isfinite(high)
                    AND isfinite(low) AND isfinite("close") AND isfinite(volume), false) AS valid
    FROM parsed
)
"""

# The fixed test model's estimate of the close, rounded half to even to cents.
TEST_MODEL_PREDICTION = """
CASE WHEN isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite(volume)
     THEN round_even((0.777::DOUBLE + (-0.56)::DOUBLE * "open" + 0.78::DOUBLE * high
                      + 0.78::DOUBLE * low + 0.001::DOUBLE * volume) * 100, 0) / 100
END
"""
