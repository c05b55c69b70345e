SELECT table_name, reason, count(*) AS hits FROM audit_rejections GROUP BY ALL
