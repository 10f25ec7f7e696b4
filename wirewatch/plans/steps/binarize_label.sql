SELECT record_id, label_name, label FROM {{labelled_records}}
