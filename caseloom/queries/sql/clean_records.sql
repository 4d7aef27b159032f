WITH typed AS ($_typed_intake)
$_cleaned
