-- The three order views, joined.
-- uses: unified_base, item_totals, payment_totals
SELECT * FROM unified_base LEFT JOIN item_totals USING (order_id) LEFT JOIN payment_totals USING (order_id)
