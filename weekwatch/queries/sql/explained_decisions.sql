SELECT * EXCLUDE (scored_only) FROM fused_decisions JOIN _indicators USING (entity_key) WHERE scored_only
