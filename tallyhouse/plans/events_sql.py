"""DuckDB reference queries for the plans in ``events``."""


def _json_string_sql(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') = 'VARCHAR', doc ->> '$.{path}', NULL)"


def _json_integer_sql(path: str) -> str:
    return f"""if(json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT'),
                  try_cast(doc ->> '$.{path}' AS BIGINT), NULL)"""


EVENTS_CTE = f"""
documents AS MATERIALIZED (
    SELECT log_id, body, try_cast(body AS JSON) AS doc FROM event_log
    WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'),
logged AS MATERIALIZED (
    SELECT *, {_json_string_sql("tipo_evento")} AS event_type, {_json_integer_sql("producto_id")} AS product_id,
           if(regexp_matches({_json_string_sql("fecha_evento")}, 'T.*(Z|[+-][0-9:]+)$'),
              try_cast(doc ->> '$.fecha_evento' AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
              NULL) AS event_time
    FROM documents),
updates AS (
    SELECT log_id, event_time, {_json_string_sql("usuario")} AS user_name, product_id,
           {_json_integer_sql("detalles.cantidad_anterior")} AS quantity_before,
           {_json_integer_sql("detalles.cantidad_nueva")} AS quantity_after,
           {_json_string_sql("detalles.motivo")} AS reason
    FROM logged WHERE event_type = 'ACTUALIZACION_STOCK')"""

STOCK_UPDATE_EVENTS = f"WITH {EVENTS_CTE} SELECT * FROM updates"

LOW_STOCK_EVENTS = f"""
WITH {EVENTS_CTE}
SELECT log_id, event_time, product_id, {_json_integer_sql("detalles.stock_actual")} AS stock,
       {_json_integer_sql("detalles.umbral_minimo")} AS threshold,
       if(json_type(doc, '$.detalles.alerta_enviada') = 'BOOLEAN',
          (doc ->> '$.detalles.alerta_enviada') = 'true', NULL) AS alert_sent
FROM logged WHERE event_type = 'ALERTA_STOCK_BAJO'
"""

NEW_PRODUCT_ATTRIBUTES = f"""
WITH {EVENTS_CTE},
registrations AS (
    SELECT *, doc -> '$.detalles.etiquetas_extra' AS tags,
           doc -> '$.detalles.especificaciones_tecnicas' AS specs
    FROM logged WHERE event_type = 'REGISTRO_PRODUCTO_NUEVO')
SELECT log_id, event_time, product_id, 'CATEGORY' AS attribute, 'categoria' AS name,
       {_json_string_sql("detalles.categoria")} AS value
FROM registrations
UNION ALL
SELECT log_id, event_time, product_id, 'TAG', (place + 1)::VARCHAR, tags ->> place
FROM (SELECT *, unnest(range(json_array_length(tags)::BIGINT)) AS place FROM registrations)
UNION ALL
SELECT log_id, event_time, product_id, 'SPEC', unnest(json_keys(specs)), unnest(specs ->> '$.*')
FROM registrations WHERE json_type(specs) = 'OBJECT'
"""

PAYLOAD_PROFILE = f"""
WITH {EVENTS_CTE}
SELECT event_type, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS document_count, min(log_id) AS first_log_id, max(log_id) AS last_log_id
FROM (SELECT log_id, event_type, unnest(json_keys(doc, '$.detalles')) AS field,
             unnest(json_type(doc, '$.detalles.*')) AS kind
      FROM logged WHERE event_type IS NOT NULL AND json_type(doc, '$.detalles') = 'OBJECT')
GROUP BY ALL
"""

STOCK_LOG_GAPS = f"""
WITH {EVENTS_CTE}
SELECT log_id, product_id, event_time, lag(log_id) OVER w AS previous_log_id,
       quantity_before - lag(quantity_after) OVER w AS unexplained_units
FROM updates
WHERE log_id IN (SELECT min(log_id) FROM event_log GROUP BY body)
  AND event_time IS NOT NULL AND product_id IS NOT NULL
  AND quantity_before IS NOT NULL AND quantity_after IS NOT NULL
WINDOW w AS (PARTITION BY product_id ORDER BY event_time, log_id) QUALIFY unexplained_units <> 0
"""
