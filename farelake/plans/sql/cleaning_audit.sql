-- uses: checked_records
UNPIVOT (
    SELECT
        count(*) FILTER (outcome = 'data_invalida') AS data_invalida,
        count(*) FILTER (outcome = 'gmv_negativo_ou_zero') AS gmv_negativo_ou_zero,
        count(*) FILTER (outcome = 'origem_igual_destino') AS origem_igual_destino,
        count(*) FILTER (outcome = 'inconsistencia_ida_volta') AS inconsistencia_ida_volta,
        count(*) FILTER (outcome = 'ticket_unico_com_volta') AS ticket_unico_com_volta,
        count(*) FILTER (outcome <> 'ok') AS total_removido,
        count(*) FILTER (outcome = 'ok') AS total_restante
    FROM checked_records
    WHERE source = 'history'
) ON COLUMNS(*) INTO NAME outcome VALUE row_count
