SELECT feature_id, feature_name,
       trim(split_part(mnar_dependency, ' — ', 1)) AS mnar_flag,
       trim(split_part(jurisdiction_variant, ' — ', 1)) AS juris_flag,
       substr(formula, 1, 200) AS formula_short,
       regexp_extract(formula, '^([^\r\n]*)', 1) AS first_line,
       len(list_filter(string_split(input_variables, ';'), lambda x: trim(x) <> ''))::INTEGER AS n_inputs
FROM feature_register
