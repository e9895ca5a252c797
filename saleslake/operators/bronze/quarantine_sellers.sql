-- sellers_quarantine: every sellers feed row meeting the reject rule, copies kept.
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
       'seller_id_null' AS failure_reason,
       current_timestamp AS _ingest_ts,
       source_file AS _source_file,
       batch_id AS _batch_id
FROM seller_feed
WHERE seller_id IS NULL
