WITH RECURSIVE chart AS (
  SELECT account_id, CASE WHEN parent_account IN (SELECT account_id FROM chart_of_accounts) THEN parent_account END AS parent
  FROM chart_of_accounts),
anc(descendant, ancestor, dist) AS (
  SELECT account_id, account_id, 0 FROM chart
  UNION ALL
  SELECT a.descendant, c.parent, a.dist + 1 FROM anc a JOIN chart c ON a.ancestor = c.account_id WHERE c.parent IS NOT NULL),
own AS (
  SELECT l.account_id, sum(CASE WHEN l.debit_credit = 'D' THEN coalesce(l.amount_vnd, l.amount)
                                WHEN l.debit_credit = 'C' THEN -coalesce(l.amount_vnd, l.amount) ELSE 0 END) AS own
  FROM $clean_lines l JOIN $posted_headers h ON l.txn_id = h.txn_id GROUP BY 1),
depth AS (SELECT descendant AS account_id, max(dist) AS depth FROM anc GROUP BY 1),
rolled AS (SELECT a.ancestor AS account_id, sum(coalesce(o.own, 0)) AS rolled
           FROM anc a LEFT JOIN own o ON a.descendant = o.account_id GROUP BY 1)
SELECT c.account_id, CAST(d.depth AS INTEGER) AS depth, CAST(round(coalesce(o.own, 0), 0) AS DECIMAL(38,0)) AS own_net,
  CAST(round(r.rolled, 0) AS DECIMAL(38,0)) AS rolled_net
FROM chart c JOIN depth d ON c.account_id = d.account_id JOIN rolled r ON c.account_id = r.account_id
LEFT JOIN own o ON c.account_id = o.account_id
