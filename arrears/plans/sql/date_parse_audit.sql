SELECT table_name, column_name, count(src_pos) - count(written) AS null_count, count(parsed) AS valid_count,
       count(written) - count(parsed) AS invalid_count, min(parsed) AS first_day, max(parsed) AS last_day
FROM (SELECT table_name, column_name, src_pos,
             if(column_name = 'datsituacao', datsituacao, datcadastramento) AS written,
             if(column_name = 'datsituacao', status_day, registration_day) AS parsed
      FROM (SELECT *, unnest(['datsituacao', 'datcadastramento']) AS column_name
            FROM (VALUES ('certificates', false), ('certificate_updates', true)) audited(table_name, is_update))
      LEFT JOIN typed_row USING (is_update))
GROUP BY table_name, column_name
