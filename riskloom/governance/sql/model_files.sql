select *, sha256(file_content) as file_hash
from workspace_files
where regexp_full_match(file_path, 'models/(staging|mart)/[^/]*\.sql')
