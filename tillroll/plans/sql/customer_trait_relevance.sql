WITH traits AS (
    SELECT unnest([
        {'t': 'Customer_Age', 'v': CAST(Customer_Age AS VARCHAR)}, {'t': 'Age_Group', 'v': Age_Group},
        {'t': 'Customer_Gender', 'v': Customer_Gender}, {'t': 'Country', 'v': Country}, {'t': 'State', 'v': State}
    ]) AS trait, Product
    FROM sale_records
    WHERE Product IS NOT NULL
),
kept AS (
    SELECT trait.t AS t, lower(trim(nfc_normalize(trait.v))) AS v, lower(trim(nfc_normalize(Product))) AS p
    FROM traits
    WHERE trait.v IS NOT NULL
),
n AS (SELECT t, count(*)::DOUBLE AS n, count(DISTINCT v)::DOUBLE AS r, count(DISTINCT p)::DOUBLE AS k FROM kept GROUP BY t),
vs AS (SELECT t, v, count(*)::DOUBLE AS rows FROM kept GROUP BY t, v),
ps AS (SELECT t, p, count(*)::DOUBLE AS rows FROM kept GROUP BY t, p),
o AS (SELECT t, v, p, count(*)::DOUBLE AS o FROM kept GROUP BY t, v, p),
x AS (
    -- Every pair of a value and a product counts, also those that no line holds.
    SELECT n.t, sum((coalesce(o.o, 0) - vs.rows * ps.rows / n.n) ** 2 / (vs.rows * ps.rows / n.n)) AS x
    FROM n JOIN vs ON vs.t = n.t JOIN ps ON ps.t = n.t LEFT JOIN o ON o.t = n.t AND o.v = vs.v AND o.p = ps.p
    GROUP BY n.t
)
SELECT n.t AS Trait, CAST(n AS BIGINT) AS Lines, CAST(r AS BIGINT) AS Trait_Values,
    CASE WHEN n > 1 THEN sqrt(greatest(0, x / n - (r - 1) * (k - 1) / (n - 1))
        / nullif(least(r - (r - 1) ** 2 / (n - 1), k - (k - 1) ** 2 / (n - 1)) - 1, 0)) END AS Association
FROM n JOIN x ON x.t = n.t
