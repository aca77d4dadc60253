-- Each tenant's configured account matched against the accounts its token sees: account_id
-- when neither NULL nor empty, else id, with every 'act_' removed; the lowest list position wins.
WITH visible AS (
    SELECT tenant_id, list_position, id, name,
           replace(coalesce(nullif(account_id, ''), id), 'act_', '') AS number
    FROM ad_accounts
),
hits AS (
    SELECT t.tenant_id, v.id, v.name, v.list_position,
           row_number() OVER (PARTITION BY t.tenant_id ORDER BY v.list_position) AS rn
    FROM tenants t JOIN visible v ON v.tenant_id = t.tenant_id AND v.number = replace(t.account_id, 'act_', '')
)
SELECT t.tenant_id, h.id IS NOT NULL AS matched, h.id AS matched_id, h.name AS matched_name, h.list_position
FROM tenants t LEFT JOIN hits h ON h.tenant_id = t.tenant_id AND h.rn = 1
