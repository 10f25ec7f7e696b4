SELECT * FROM {{training_texts}}
