-- The streamed snapshot equals the batch merge of all distinct changes in time order.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
ch AS (SELECT DISTINCT * FROM account_updates),
lastid AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
                          FROM ch WHERE op IN ('insert', 'delete')) WHERE rn = 1),
lastupd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
                           FROM ch WHERE op = 'update') WHERE rn = 1),
ids AS (SELECT account_id FROM a UNION SELECT account_id FROM ch),
x AS (
  SELECT ids.account_id, a.account_id IS NOT NULL AS in_snap, a.customer_id AS s_cust, a.account_type AS s_type,
         a.account_status AS s_status, a.balance AS s_bal, a.created_at AS s_created,
         l.op AS l_op, l.changed_at AS l_t, l.change_id AS l_id, l.customer_id AS l_cust, l.account_type AS l_type,
         l.account_status AS l_status, l.balance AS l_bal,
         u.changed_at AS u_t, u.change_id AS u_id, u.account_status AS u_status, u.balance AS u_bal
  FROM ids LEFT JOIN a ON a.account_id = ids.account_id
  LEFT JOIN lastid l ON l.account_id = ids.account_id
  LEFT JOIN lastupd u ON u.account_id = ids.account_id),
y AS (SELECT *, u_t IS NOT NULL AND (l_t IS NULL OR (u_t, u_id) > (l_t, l_id)) AS upd_wins FROM x)
SELECT account_id,
       CASE WHEN l_op = 'insert' THEN l_cust ELSE s_cust END AS customer_id,
       CASE WHEN l_op = 'insert' THEN l_type ELSE s_type END AS account_type,
       CASE WHEN upd_wins THEN u_status WHEN l_op = 'insert' THEN l_status ELSE s_status END AS account_status,
       CASE WHEN upd_wins THEN u_bal WHEN l_op = 'insert' THEN l_bal ELSE s_bal END AS balance,
       CASE WHEN l_op = 'insert' THEN l_t ELSE s_created END AS created_at
FROM y
WHERE l_op = 'insert' OR (l_op IS NULL AND in_snap)
