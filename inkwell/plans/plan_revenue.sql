-- Revenue plan: each channel's months among the last six up to the latest order month are
-- its baseline; plan step h = 1..12 takes baseline entry (h-1) mod k, grown monthly by each
-- scenario's annual rate (Base 8%, Optimistic 15%, Conservative 3%), rounded to cents.
WITH monthly AS ({channel_monthly_revenue}),
origin AS (SELECT max(month) AS l FROM monthly),
base AS (
    SELECT m.Channel, m.revenue, o.l,
           row_number() OVER (PARTITION BY m.Channel ORDER BY m.month) AS pos,
           count(*) OVER (PARTITION BY m.Channel) AS k
    FROM monthly m, origin o
    WHERE m.month >= o.l - INTERVAL 5 MONTH
),
scenarios(scenario, growth) AS (
    VALUES ('Base', 0.08), ('Optimistic', 0.15), ('Conservative', 0.03)
),
steps AS (
    SELECT b.Channel, b.l, h, s.scenario, s.growth, b.revenue
    FROM base b, range(1, 13) t(h), scenarios s
    WHERE b.pos = ((h - 1) % b.k) + 1
)
SELECT (l + to_months(h))::DATE AS plan_month, Channel, scenario,
       round(revenue * pow(1 + (pow(1 + growth, 1.0 / 12) - 1), h), 2) AS target_revenue,
       'FY' || year(l + to_months(h)) AS fiscal_year,
       'Q' || quarter(l + to_months(h)) AS fiscal_quarter,
       h::INTEGER AS plan_months_ahead
FROM steps
