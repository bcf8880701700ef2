select * replace (upper(step) as step, upper(field_name) as field_name, upper(star_source) as star_source)
from model_fields
