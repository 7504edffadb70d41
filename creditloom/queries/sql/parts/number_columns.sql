, number_columns AS (
    PIVOT new_numbers ON feature IN (
        'cnt_children', 'cnt_fam_members', 'amt_income_total', 'amt_credit', 'amt_annuity', 'amt_goods_price',
        'region_population_relative', 'region_rating_client', 'days_birth', 'days_employed', 'days_registration',
        'days_last_phone_change', 'own_car_age', 'flag_mobil', 'flag_email', 'cnt_enquiries_year',
        'years_beginexpluatation_avg', 'years_beginexpluatation_medi', 'commonarea_medi',
        'ext_score_1', 'ext_score_2', 'ext_score_3', 'var_1', 'var_2'
    ) USING any_value(value) GROUP BY dataset, sk_id_curr
)
