SELECT list_name, id, parent_id, name FROM lists
