, text_columns AS (
    PIVOT new_texts ON feature IN (
        'name_contract_type', 'code_gender', 'flag_own_car', 'name_type_suite', 'name_income_type',
        'name_education_type', 'name_family_status', 'name_housing_type', 'occupation_type', 'organization_type',
        'wallsmaterial_mode', 'employer_name'
    ) USING any_value(value) GROUP BY dataset, sk_id_curr
)
