-- One row per user-week and indicator.
SELECT entity_key, indicator, fired
FROM threat_indicators
UNPIVOT (fired FOR indicator IN (COLUMNS(* EXCLUDE (entity_key))))
