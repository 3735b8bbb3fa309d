SELECT id AS contact_id, 'Import: CEDR Roster' AS new_source FROM contact
WHERE starts_with(external_identifier, 'CEDR-') AND (source IS NULL OR source = '')
