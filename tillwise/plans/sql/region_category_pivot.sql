SELECT region,
       sum(cents) FILTER (category = 'Appliances') / 100 AS appliances,
       sum(cents) FILTER (category = 'Audio') / 100 AS audio,
       sum(cents) FILTER (category = 'Bakery') / 100 AS bakery,
       sum(cents) FILTER (category = 'Books') / 100 AS books,
       sum(cents) FILTER (category = 'Furniture') / 100 AS furniture,
       sum(cents) FILTER (category = 'Garden') / 100 AS garden,
       sum(cents) FILTER (category = 'Pantry') / 100 AS pantry,
       sum(cents) FILTER (category = 'Pets') / 100 AS pets,
       sum(cents) FILTER (category = 'Pharmacy') / 100 AS pharmacy,
       sum(cents) FILTER (category = 'Shoes') / 100 AS shoes,
       sum(cents) FILTER (category = 'Toys') / 100 AS toys
FROM ({{shared/transactions}})
GROUP BY region
