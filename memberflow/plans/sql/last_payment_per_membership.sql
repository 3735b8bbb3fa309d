WITH last AS (SELECT membership_id, max(contribution_id) AS contribution_id FROM membership_payment GROUP BY 1),
     pay AS (SELECT DISTINCT id, amount_level, region, chapter FROM contribution)
SELECT l.membership_id, l.contribution_id, p.amount_level, p.region, p.chapter
FROM last l LEFT JOIN pay p ON p.id = l.contribution_id
