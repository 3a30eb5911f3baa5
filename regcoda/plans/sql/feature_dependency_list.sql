SELECT feature_id, mas_function, mnar_flag, juris_flag, label FROM (${feature_flags}) f WHERE mnar_flag IN ('YES', 'PARTIAL')
