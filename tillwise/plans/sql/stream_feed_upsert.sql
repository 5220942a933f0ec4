{{merge_transaction_feed}}
