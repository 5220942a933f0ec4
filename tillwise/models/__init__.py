"""Models trained on the transaction ledger, with functions to evaluate them on unseen data."""
