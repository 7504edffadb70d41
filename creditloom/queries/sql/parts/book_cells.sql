-- include previous_cells
,
-- include bureau_cells
, book_features AS (
    SELECT DISTINCT 'bureau' AS origin, feature FROM bureau_cells
    UNION ALL SELECT 'previous', feature FROM previous_profile WHERE kept
), book_cells AS (
    FROM (FROM bureau_cells UNION ALL FROM previous_cells) JOIN book_features USING (feature) WHERE value IS NOT NULL
)
