-- uses: customer_ticket_summary, customer_rfm
SELECT customer, tickets_total, lower_fence, upper_fence, outlier_pct
FROM customer_rfm JOIN customer_ticket_summary ON tickets_total NOT BETWEEN lower_fence AND upper_fence
