SELECT customer, r, f, m, segment, retuned_segment FROM ({{rfm_rule_retuning}}) WHERE changed
