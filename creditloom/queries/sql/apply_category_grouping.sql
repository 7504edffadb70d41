WITH recorded AS (
    FROM category_groups SEMI JOIN
    (FROM application_train UNPIVOT (category FOR feature IN (organization_type, occupation_type)))
    USING (feature, category)
)
SELECT sk_id_curr, coalesce(employer.group_name, organization_type) AS tfb_organization_type,
       coalesce(job.group_name, occupation_type) AS tfb_occupation_type
FROM application_test
LEFT JOIN recorded employer ON employer.feature = 'organization_type' AND employer.category = organization_type
LEFT JOIN recorded job ON job.feature = 'occupation_type' AND job.category = occupation_type
