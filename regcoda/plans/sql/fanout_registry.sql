SELECT f.var_id, f.tp_code, f.tp_name, r.variable_name, r.actor_type, r.val_primary, r.access
FROM (${point_fanout}) f JOIN (${clean_registry}) r ON r.var_id = f.var_id
