-- rev_3m / rev_1m - 1 to four decimals, in whole cents because DuckDB divides decimals as floats.
CAST(
    (sign(rev_3m - rev_1m) * sign(rev_1m)
        * ((20000 * abs((rev_3m - rev_1m) * 100)::HUGEINT + abs(rev_1m * 100)::HUGEINT)
            // nullif(2 * abs(rev_1m * 100)::HUGEINT, 0))
    )::DECIMAL(20, 0) * 0.0001 AS DECIMAL(18, 4)
)
