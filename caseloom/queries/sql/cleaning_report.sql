WITH typed AS ($_typed_intake)
$_report
