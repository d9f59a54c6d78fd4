-- uses: route_pareto
SELECT origin, destination, rank::INT AS rank, row_count FROM route_pareto WHERE rank <= 15
