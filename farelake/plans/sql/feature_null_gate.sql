-- uses: feature_values, train_rows
SELECT customer, feature, count(*) AS row_count
FROM feature_values JOIN train_rows USING (customer)
WHERE value IS NULL AND feature <> 'gmv_mean'
GROUP BY customer, feature
