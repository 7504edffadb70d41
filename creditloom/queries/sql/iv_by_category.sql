WITH binned AS (
    SELECT feature, bin, target
    FROM (FROM previous_application
          UNPIVOT (bin FOR feature IN (name_contract_status, name_goods_category, channel_type)))
    JOIN application_train USING (sk_id_curr)
)
-- include odds
SELECT * RENAME (bin AS category) FROM with_odds
