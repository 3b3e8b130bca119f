-- Recruitment funnel over all requisitions, counts floored at 0 as clean_recruitment does
-- (requisition ids are unique, so no row is dropped): applications, interviews, offers and
-- acceptances, each with its conversion from the previous stage, rounded half up.
WITH s AS (
    SELECT sum(greatest(coalesce(ApplicationsReceived, 0), 0)) AS a,
           sum(greatest(coalesce(Interviewed, 0), 0)) AS i,
           sum(greatest(coalesce(OffersExtended, 0), 0)) AS o,
           sum(greatest(coalesce(OfferAccepted, 0), 0)) AS c
    FROM requisitions
),
stages AS (
    SELECT 1 AS stage_order, 'Applications' AS stage, a AS count, NULL::BIGINT AS prev FROM s
    UNION ALL SELECT 2, 'Interviews', i, a FROM s
    UNION ALL SELECT 3, 'Offers', o, i FROM s
    UNION ALL SELECT 4, 'Acceptances', c, o FROM s
)
SELECT stage_order::INTEGER AS stage_order, stage, count::BIGINT AS count,
       CASE WHEN prev > 0 THEN round(100.0 * count / prev, 2) END AS conversion_pct
FROM stages
