-- Each binned feature's PSI between the base rows and a period: the val split or a purchase month.
-- uses: decile_bins
WITH members AS (
    SELECT feature, round(number, 9) AS number, unnest([if(in_base, 'base', NULL), split, year_month]) AS period
    FROM feature_values
),
shares AS (
    SELECT
        decile_bins.feature,
        periods.period,
        up_to,
        count(number) AS n,
        if(n = 0, 0.0001, n / sum(n) OVER (PARTITION BY decile_bins.feature, periods.period)) AS share
    FROM decile_bins
    CROSS JOIN (SELECT period FROM members UNION SELECT 'val') AS periods
    LEFT JOIN members
        ON members.feature = decile_bins.feature AND members.period = periods.period
        AND number > above AND number <= up_to
    GROUP BY decile_bins.feature, periods.period, up_to
)
SELECT
    feature,
    later.period,
    if(count(*) < 2 OR sum(base.n) <= 10, 0, sum((base.share - later.share) * ln(base.share / later.share))) AS psi
FROM shares AS base
JOIN shares AS later USING (feature, up_to)
WHERE base.period = 'base'
GROUP BY feature, later.period
