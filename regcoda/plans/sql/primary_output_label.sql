SELECT feature_id, label, mnar_flag, juris_flag FROM (${feature_flags}) f
