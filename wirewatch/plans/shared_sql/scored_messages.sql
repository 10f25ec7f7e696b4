-- Every scorable message with the verdict of the current forest.
SELECT * FROM {{judged_messages}} WHERE model_name = 'current'
