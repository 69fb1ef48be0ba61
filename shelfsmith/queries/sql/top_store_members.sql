SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY units DESC NULLS LAST, member_id)::INT AS member_rank
FROM store_members
QUALIFY member_rank <= 15000
