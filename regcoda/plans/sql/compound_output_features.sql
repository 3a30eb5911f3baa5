SELECT feature_id, feature_name, array_to_string(kinds, '/') AS kinds, len(kinds)::INTEGER AS n_kinds,
       split_part(mnar_dependency, '.', 1) || '.' AS first_sentence
FROM (SELECT *, list_filter(['Income', 'Cost', 'Risk', 'Market', 'Option'], lambda k: contains(output_type, k)) AS kinds FROM feature_register) f
WHERE len(kinds) > 1
