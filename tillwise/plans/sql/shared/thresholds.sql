SELECT unnest([1.5, 2.0, 2.5, 3.0]::DOUBLE[]) AS threshold
