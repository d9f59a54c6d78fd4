-- uses: trip_labels
SELECT row_id AS delivery_id, * EXCLUDE (source, row_id) FROM trip_labels WHERE source = 'feed'
