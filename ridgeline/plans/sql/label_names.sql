-- Every image row with its class name.
SELECT i.image_id, i.label, c.name FROM images i LEFT JOIN class_names c ON c.class_id = i.label
