SELECT * FROM ({{customer_value_classes}}) WHERE customer_type = 'High Value'
