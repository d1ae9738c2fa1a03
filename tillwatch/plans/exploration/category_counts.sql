SELECT category, count(*) AS n FROM card_transactions GROUP BY category
