SELECT feature_id, feature_name, mas_function, source_agent_id, target_agent_id,
       CASE WHEN output_type IS NULL THEN 'Unknown'
            WHEN contains(output_type, 'Income') THEN 'Income' WHEN contains(output_type, 'Cost') THEN 'Cost'
            WHEN contains(output_type, 'Risk') THEN 'Risk' WHEN contains(output_type, 'Market') THEN 'Market'
            WHEN contains(output_type, 'Option') THEN 'Option' ELSE 'Unknown' END AS label,
       trim(split_part(mnar_dependency, ' — ', 1)) AS mnar_flag,
       trim(split_part(jurisdiction_variant, ' — ', 1)) AS juris_flag
FROM feature_register
