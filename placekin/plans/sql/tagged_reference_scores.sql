SELECT * REPLACE (indicator_id || '|' || locale AS indicator_id), locale AS ref_location
FROM {{similarity_to_reference}}
