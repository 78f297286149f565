SELECT batch_id, entity, file_name, missing_columns, extra_columns, first_delivery, accepted FROM batches
