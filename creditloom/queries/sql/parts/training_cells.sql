-- include application_cells
, numbers AS (FROM all_numbers WHERE dataset = 'train' AND value IS NOT NULL)
, texts AS (FROM all_texts WHERE dataset = 'train' AND value IS NOT NULL)
