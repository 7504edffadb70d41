, ascending AS (SELECT feature, list(value ORDER BY value) AS v, count(*) - 1 AS top FROM numbers GROUP BY feature)
, decile_edges AS (
    SELECT feature, list_sort(list_distinct([
        v[k * top // 10 + 1] + (v[(k * top + 9) // 10 + 1] - v[k * top // 10 + 1]) * (k * top % 10 / 10)
        FOR k IN range(11)
    ])) AS edges FROM ascending
), decile_bins AS (
    SELECT *, len([edge FOR edge IN edges[2:] IF edge < value])::INT AS bin
    FROM numbers JOIN decile_edges USING (feature)
)
