-- The results that the main analysis uses.
SELECT * FROM result_inclusion_flags WHERE is_included
