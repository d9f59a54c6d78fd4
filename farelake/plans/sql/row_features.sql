-- uses: checked_records
-- The features of clean purchases and deliveries that need no other table.
WITH times AS (
    SELECT 'history' AS source, source_row AS row_id, time_purchase FROM purchases
    UNION SELECT 'feed', delivery_id, time_purchase FROM purchase_feed
), timed AS (
    SELECT r.*, time_purchase, [try_cast(part AS INT) FOR part IN string_split(time_purchase, ':')] AS clock
    FROM checked_records r JOIN times t ON r.source = t.source AND coalesce(source_row, delivery_id) = row_id
    WHERE outcome = 'ok'
)
SELECT * EXCLUDE (clock),
    year(purchase_date)::SMALLINT AS purchase_year,
    month(purchase_date)::TINYINT AS purchase_month,
    day(purchase_date)::TINYINT AS purchase_day,
    (isodow(purchase_date) - 1)::TINYINT AS weekday,
    (isodow(purchase_date) >= 6)::TINYINT AS is_weekend,
    CASE WHEN purchase_date < DATE '2020-03-11' THEN 'pre-covid'
        WHEN purchase_date <= DATE '2023-05-05' THEN 'durante-covid' ELSE 'pos-covid' END AS regime,
    CASE WHEN regexp_full_match(time_purchase, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
        AND clock[1] < 24 AND clock[2] < 60 AND clock[3] < 60 THEN clock[1] END AS purchase_hour,
    ['Madrugada', 'Manhã', 'Tarde', 'Noite'][purchase_hour // 6 + 1] AS day_period,
    origin || ' -> ' || destination AS route,
    if(return_destination = '0', 'Sem Volta', return_origin || ' -> ' || return_destination) AS return_route,
    (carrier = return_carrier AND carrier <> '0')::TINYINT AS same_carrier,
    (return_destination <> '0' AND return_destination = origin AND return_origin = destination)::TINYINT
        AS mirror_route,
    carrier || ' + ' || return_carrier AS carrier_pair,
    CASE WHEN tickets = 1 THEN '1 Ticket' WHEN tickets IN (2, 3) THEN tickets || ' Tickets'
        WHEN tickets IN (4, 5) THEN '4-5 Tickets' WHEN tickets BETWEEN 6 AND 100 THEN '6+ Tickets' END AS ticket_band
FROM timed
