-- uses: rsi_components
-- Gain and loss of each close-to-close change; a missing change stays missing.
SELECT stock_id, price_date, delta,
       CASE WHEN delta IS NOT NULL THEN greatest(delta, 0.0) END AS gain,
       CASE WHEN delta IS NOT NULL THEN greatest(-delta, 0.0) END AS loss
FROM rsi_components
